"""Posting lookups: denormalized views and searches by dimension member, date, salary and skill."""

from hiremart.lookups.search import (
    postings_in_salary_range,
    postings_near,
    postings_with_skills_or_benefits,
    search_postings,
    slice_by_members,
    slice_period,
)
from hiremart.lookups.views import posting_link_rows, posting_profile, posting_star_view

__all__ = [
    "posting_link_rows",
    "posting_profile",
    "posting_star_view",
    "postings_in_salary_range",
    "postings_near",
    "postings_with_skills_or_benefits",
    "search_postings",
    "slice_by_members",
    "slice_period",
]
