"""Filters, joins, aggregations and rankings over the shop's tables."""

from . import ads, areas, categories, flows, keywords, quality
from .filters import (
    filter_actions,
    filter_age_range,
    filter_categories,
    filter_city,
    filter_date_range,
    filter_gender,
    filter_keywords,
    filter_profession,
    filter_users,
    product_clicks,
)

__all__ = [
    "ads",
    "areas",
    "categories",
    "filter_actions",
    "filter_age_range",
    "filter_categories",
    "filter_city",
    "filter_date_range",
    "filter_gender",
    "filter_keywords",
    "filter_profession",
    "filter_users",
    "flows",
    "keywords",
    "product_clicks",
    "quality",
]
