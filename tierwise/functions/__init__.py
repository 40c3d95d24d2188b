"""Scalar column functions."""

from tierwise.functions.columns import (MONTH_ABBREVIATIONS, TIER_SEPARATOR, collated, flag, ieee_div,
                                        is_finite, loan_status_description, month_abbreviation,
                                        month_start, nan_to_null, relative_change,
                                        round_half_even_2, safe_div, short_decimal, store_type,
                                        tier_label, week_ending_sunday, zero_if_null)

__all__ = ["MONTH_ABBREVIATIONS", "TIER_SEPARATOR", "collated", "flag", "ieee_div", "is_finite",
           "loan_status_description", "month_abbreviation", "month_start", "nan_to_null",
           "relative_change", "round_half_even_2", "safe_div", "short_decimal", "store_type",
           "tier_label", "week_ending_sunday", "zero_if_null"]
