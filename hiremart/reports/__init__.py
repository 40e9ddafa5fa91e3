"""Business reports built on the warehouse.

Every report takes a SparkSession and a warehouse (a directory path or an open ``Warehouse``) and
returns a DataFrame. All reports follow these conventions:

* The pay, jobs and postings measures are defined in ``hiremart.functions.measures``.
* A posting is excluded if a foreign key that the report needs has no matching dimension row. Null
  attribute values form their own group, so totals reconcile.
* Strings are compared exactly as stored, and results are not rounded.
* ``rank`` starts at 1, ordered by the measure descending and then by name, with nulls last. ``k``
  keeps the top k ranks, and ``k=None`` keeps all.
"""

from hiremart.reports.benefits import (
    benefits_by_company_size,
    benefits_per_industry,
    salary_by_benefit,
    top_benefits,
)
from hiremart.reports.employers import (
    hiring_diversity,
    hiring_trend_by_sector,
    jobs_by_industry,
    jobs_by_portal,
    portal_specialization,
    top_hiring_companies,
)
from hiremart.reports.geography import (
    hiring_trend_by_country,
    jobs_by_country,
    remote_hotspots,
    top_paying_locations,
    work_type_mix,
)
from hiremart.reports.overviews import (
    hiring_rollup,
    industry_scorecard,
    salary_percentiles_approx,
    skill_reach_approx,
)
from hiremart.reports.publish import publish_all_reports
from hiremart.reports.salary import (
    salary_by_company_size,
    salary_by_country,
    salary_by_experience,
    salary_by_industry,
    salary_by_preference,
    salary_by_qualification,
    salary_by_work_type,
    top_paying_roles,
)
from hiremart.reports.skill_sets import (
    frequent_skill_sets,
    related_skills,
    skill_combinations,
)
from hiremart.reports.skills import (
    salary_by_skill,
    skill_demand_over_time,
    skills_per_industry,
    top_skills,
    top_skills_by_industry,
)
from hiremart.reports.trends import (
    growing_industries,
    growing_skills,
    hiring_trend_by_industry,
    postings_by_year,
    salary_trend,
    skill_demand_trend,
)
from hiremart.reports.workforce import (
    experience_by_work_type,
    experience_demand,
    preference_by_role,
    qualifications_by_industry,
)

__all__ = [
    "benefits_by_company_size",
    "benefits_per_industry",
    "experience_by_work_type",
    "experience_demand",
    "frequent_skill_sets",
    "growing_industries",
    "growing_skills",
    "hiring_diversity",
    "hiring_rollup",
    "hiring_trend_by_country",
    "hiring_trend_by_industry",
    "hiring_trend_by_sector",
    "industry_scorecard",
    "jobs_by_country",
    "jobs_by_industry",
    "jobs_by_portal",
    "portal_specialization",
    "postings_by_year",
    "preference_by_role",
    "publish_all_reports",
    "qualifications_by_industry",
    "related_skills",
    "remote_hotspots",
    "salary_by_benefit",
    "salary_by_company_size",
    "salary_by_country",
    "salary_by_experience",
    "salary_by_industry",
    "salary_by_preference",
    "salary_by_qualification",
    "salary_by_skill",
    "salary_by_work_type",
    "salary_percentiles_approx",
    "salary_trend",
    "skill_combinations",
    "skill_demand_over_time",
    "skill_demand_trend",
    "skill_reach_approx",
    "skills_per_industry",
    "top_benefits",
    "top_hiring_companies",
    "top_paying_locations",
    "top_paying_roles",
    "top_skills",
    "top_skills_by_industry",
    "work_type_mix",
]
