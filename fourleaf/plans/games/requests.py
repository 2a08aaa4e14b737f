"""Parse user queries and their LLM rewrites into search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.json_cells import is_object, get_string_field
from fourleaf.functions.text import strip
from fourleaf.sources.tables import load_table

OFF_TOPIC = "NOT_RELEVANT"

_STRIP_CODE_FENCE = """CASE WHEN startswith(reply, '```json') THEN substr(reply, 8, length(reply) - 10)
                         WHEN startswith(reply, '```') THEN substr(reply, 4, length(reply) - 6) ELSE reply END"""
_FREE_ONLY_FILTER = (
    "from_json(json, 'filters struct<is_free: boolean>').filters.is_free IS TRUE"
)
_STATUS = f"""CASE WHEN raw_query = '' THEN 'empty'
                   WHEN contains(upper(reply), '{OFF_TOPIC}') AND NOT startswith(reply, '{{') THEN 'off_topic'
                   WHEN search_string = '{OFF_TOPIC}' THEN 'off_topic' ELSE 'ok' END"""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a `status`, and extract `search_string` and the `free_only` filter for 'ok' requests.

    Falls back to the raw query if the LLM response is missing or is not the expected JSON object.
    """
    response_body = F.expr(_STRIP_CODE_FENCE)
    return (
        requests.withColumns(
            {
                "raw_query": strip(F.coalesce("query", F.lit(""))),
                "reply": strip(F.col("rewrite_response")),
            }
        )
        .withColumn("json", F.when(is_object(response_body), response_body))
        .withColumn(
            "search_string",
            F.coalesce(get_string_field(F.col("json"), "search_string"), "raw_query"),
        )
        .withColumn("status", F.expr(_STATUS))
        .selectExpr(
            "request_id",
            "raw_query",
            "status",
            "IF(status = 'ok', search_string, NULL) AS search_string",
            f"status = 'ok' AND {_FREE_ONLY_FILTER} AS free_only",
            "query_vector",
        )
    )


def parse_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logged requests and parse each LLM response into a search string or an off-topic status."""
    return parse_requests(load_table(spark, data_dir, "search_requests")).drop(
        "query_vector"
    )
