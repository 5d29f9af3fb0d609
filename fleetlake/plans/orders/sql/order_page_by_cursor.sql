{{order_page_by_offset}}
