"""Analyses of accounts and organizations."""

from shelfpulse.plans.accounts.directory import (
    account_matching,
    organization_activity,
    organization_downloads,
    signup_growth,
)

__all__ = [
    "account_matching",
    "organization_activity",
    "organization_downloads",
    "signup_growth",
]
