"""Explicit schemas for all input tables, which avoid a schema inference pass on every read."""

SCHEMAS = {
    "purchase_lines": """
        order_id bigint, cust_id bigint, prod_id bigint, order_date date, pack_date date,
        sale_revenue double, sale_discount_applied double, returned_to_shop_id string, prod_size string,
        prod_web_only boolean, prod_insole boolean, prod_outlet boolean, prod_brand string, prod_title string,
        prod_type_1 string, prod_season string, prod_color string, prod_heel string,
        prod_type_3 string, prod_type_4 string, prod_type_5 string, prod_material string, prod_print string,
        prod_comfort_sole string, prod_comfort_wear string, prod_clasp string""",
    "customer_targets": "cust_id bigint, revenue_2018_2019 double",
    "model_predictions": "model string, split string, cust_id bigint, prediction double",
    "figure_records": """
        figure_id bigint, minifig_number string, name string, category string, subcategory string,
        year_released int, current_value_new string, current_value_used string, themes array<string>""",
    "figure_images": "path string, height int, width int, pixels binary",
    "games": """
        appid bigint, name string, short_description string, about_the_game string, detailed_description string,
        release_date string, price double, header_image string, windows int, mac int, linux int,
        developers_json string, publishers_json string, categories_json string, genres_json string,
        tags_json string, positive bigint, negative bigint""",
    "game_vectors": "appid bigint, embedded_at timestamp_ntz, embedding array<float>",
    "game_reviews": """
        review_id bigint, appid bigint, language string, review string, weighted_vote_score double,
        created_at timestamp_ntz""",
    "search_requests": """
        request_id bigint, requested_at timestamp_ntz, query string, rewrite_response string,
        query_vector array<float>""",
    "graph_nodes": """
        node_id bigint, label string, name string, action string, doc_id string, claim_id bigint,
        sequence_order int, cluster_id bigint, category string, date_range_earliest date,
        date_range_latest date, text string""",
    "graph_edges": """
        edge_id bigint, src bigint, dst bigint, edge_type string, action string, doc_id string,
        claim_id bigint, sequence_order int""",
    "name_aliases": "variant string, canonical string, label string",
    "text_model": "token string, weight double, embedding array<float>",
    "image_network": "filter_id bigint, layer int, channel int, bias double, weights array<float>",
}
