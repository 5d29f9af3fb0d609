WITH centroids AS ({{category_centroids}})
SELECT a.category AS category_a, b.category AS category_b,
       list_inner_product(a.centroid, b.centroid)
           / nullif(sqrt(list_inner_product(a.centroid, a.centroid) * list_inner_product(b.centroid, b.centroid)), 0)
           AS similarity
FROM centroids a JOIN centroids b ON a.category < b.category
