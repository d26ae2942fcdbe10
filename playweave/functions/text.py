"""Display labels and route names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when

# HTTP routes exposed by the service.
COLD_START_ROUTE = "/cold-start"
FIXED_ROUTES = ("/recommend", COLD_START_ROUTE, "/feedback", "/health", "/metrics")
SIMILAR_ROUTE = "/track/{id}/similar"
SIMILAR_PATH_PATTERN = r"\A/track/([^/]+)/similar\z"
OTHER_ROUTE = "other"


def display_label() -> Column:
    """Format a catalog row as ``<title> by <artist> (<genre>)``, leaving null fields empty."""
    return concat_ws("", "title", lit(" by "), "artist", lit(" ("), "genre", lit(")"))


def normalize_route(path_col: str = "url_path") -> Column:
    """Map a URL path to its route template, which limits cardinality to seven values."""
    return (
        when(col(path_col).isin(*FIXED_ROUTES), col(path_col))
        .when(col(path_col).rlike(SIMILAR_PATH_PATTERN), SIMILAR_ROUTE)
        .otherwise(OTHER_ROUTE)
    )
