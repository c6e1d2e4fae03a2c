"""Brand extraction and cleaning for free-text product names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.predicates import like_any

# Known malformed product names in orders, mapped to their corrections.
PRODUCT_NAME_FIXES = {'27in"" 4k gaming monitor': "27in 4K gaming monitor"}


@dataclass(frozen=True)
class BrandRules:
    """``LIKE`` patterns per brand. The first matching brand takes precedence."""

    patterns: Mapping[str, Sequence[str]]
    fallback: str
    lower_case: bool = False


# Case-insensitive rules. All brands except Apple match anywhere in the name.
BRANDS_ANY_CASE = BrandRules(
    {
        "Apple": ("apple%", "macbook air laptop"),
        "ThinkPad": ("%thinkpad%",),
        "Samsung": ("%samsung%",),
        "Bose": ("%bose%",),
    },
    fallback="unknown",
    lower_case=True,
)

# Case-sensitive prefix rules, using the spelling in the product catalogue.
BRANDS_BY_PREFIX = BrandRules(
    {
        "Apple": ("Apple%", "Macbook%"),
        "Samsung": ("Samsung%",),
        "ThinkPad": ("ThinkPad%",),
        "Bose": ("bose%",),
    },
    fallback="Unknown",
)


def brand(rules: BrandRules = BRANDS_ANY_CASE) -> Column:
    """Derive the brand from ``product_name``, using the fallback for null or unmatched names."""
    name = F.lower("product_name") if rules.lower_case else F.col("product_name")
    matches = [
        F.when(like_any(name, patterns), label)
        for label, patterns in rules.patterns.items()
    ]
    return F.coalesce(*matches, F.lit(rules.fallback)).alias("brand")


def clean_product_name(fixes: Mapping[str, str] = PRODUCT_NAME_FIXES) -> Column:
    """Return ``product_name`` with the exact-match replacements in ``fixes`` applied."""
    name = F.col("product_name")
    replacements = [
        F.when(name == malformed, corrected) for malformed, corrected in fixes.items()
    ]
    return F.coalesce(*replacements, name).alias("product_clean")
