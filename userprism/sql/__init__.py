"""SQL access: exports and results as views, and feature functions for SQL users."""

from userprism.sql.functions import (
    FEATURE_FUNCTIONS,
    register_feature_functions,
    register_views,
    sql_feature_functions,
    sql_over_views,
)

__all__ = [
    "FEATURE_FUNCTIONS",
    "register_feature_functions",
    "register_views",
    "sql_feature_functions",
    "sql_over_views",
]
