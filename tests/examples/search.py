"""Test cases for exact vector search and document text processing."""

from decimal import Decimal

from tests.examples import Example, rows


def records(extra_columns: str, *values: tuple) -> dict[str, list[dict]]:
    """Build `vector_records` from (id, kind, 2D embedding, *extra) tuples, zero-padding vectors to 384 dimensions."""
    unpadded = rows(f"record_id kind embedding {extra_columns}", *values)
    return {
        "vector_records": [
            row | {"embedding": [*row["embedding"], *[0] * 382]} for row in unpadded
        ]
    }


SEARCH_CORPUS = records(
    "category title body",
    (1, "document", (3, 4), "a", "", "ÍNDICE, índice"),
    (2, "document", (6, 8), "a", "", None),
    (3, "document", (1, 0), "B", "", "indice lento"),
    (4, "document", (0, 0), "a", "", "índice 2"),
    (5, "document", (0, 1), None, "", "2 índice"),
    (9, "search", (1, 0), "a", "¿Índice 2?", None),
)

EXAMPLES = [
    Example(
        "semantic_search",
        SEARCH_CORPUS,
        "metric place record_id",
        [
            (metric, rank, record_id)
            for metric, ranked_ids in {
                "cosine": (3, 1, 2, 5),
                "l2": (3, 5, 1, 2),
                "dot": (2, 1, 3, 5),
            }.items()
            for rank, record_id in enumerate(ranked_ids, start=1)
        ],
    ),
    Example(
        "filtered_search",
        SEARCH_CORPUS,
        "filter_name place record_id similarity",
        [("category", 1, 1, 0.6), ("category", 2, 2, 0.6), ("threshold", 1, 3, 1.0)],
    ),
    Example(
        "filtered_search",
        records(
            "price",
            (1, "product", (0, 1), Decimal(400)),
            (2, "product", (1, 0), Decimal("400.01")),
            (3, "product", (1, 0), None),
            (9, "search", (1, 0), None),
        ),
        "filter_name record_id",
        [("price", 1)],
    ),
    Example(
        "hybrid_search",
        SEARCH_CORPUS,
        "place record_id text_score score",
        [(1, 3, 0.0, 0.6), (2, 1, 0.5, 0.56), (3, 5, 1.0, 0.4), (4, 2, 0.0, 0.36)],
    ),
    Example(
        "category_centroids",
        SEARCH_CORPUS,
        "category documents centroid[0] centroid[1]",
        [("a", 2, 4.5, 6.0), ("B", 1, 1.0, 0.0), (None, 1, 0.0, 1.0)],
    ),
    Example(
        "centroid_similarity",
        SEARCH_CORPUS,
        "category_a category_b similarity",
        [("B", "a", 0.6)],
    ),
    Example(
        "profile_recommendations",
        records(
            "code seen_codes",
            (1, "product", (6, 0), "a", None),
            (2, "product", (0, 8), "b", None),
            (3, "product", (-6, 0), "c", None),
            (4, "product", (-1, 0), "d", None),
            (8, "profile", (0, 0), "", ["a", "a", "b", None, "D"]),
            (9, "profile", (0, 0), "", ["a", "c"]),
        ),
        "profile_id place record_id affinity",
        [(8, 1, 3, -0.6), (8, 2, 4, -0.6)],
    ),
    Example(
        "document_chunks",
        records(
            "body",
            (7, "document", (1, 0), " Es 2.5\tya.\n¿Sí?! no. "),
            (8, "document", (1, 0), None),
        ),
        "chunk_text metadata",
        [
            ("Es 2.5\tya.", '{"doc":7,"idx":0,"palabras":3}'),
            ("¿Sí?!", '{"doc":7,"idx":1,"palabras":1}'),
            ("no.", '{"doc":7,"idx":2,"palabras":1}'),
        ],
    ),
]
