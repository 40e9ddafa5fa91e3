"""Denormalized views of all postings, so analysts can query them without writing joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import pay
from hiremart.operators.frames import union_all
from hiremart.plans.links import join_by_posting, named_links, with_name_list
from hiremart.plans.star import star_join
from hiremart.schema import LINK_KINDS, POSTING_LABEL_KINDS
from hiremart.sources.warehouse import WarehouseLike, open_warehouse

_VIEW_ATTRIBUTES = (
    "full_date",
    "country",
    "city",
    "company_name",
    "company_size",
    "industry",
    "sector",
    "job_title",
    "role",
    "min_years",
    "max_years",
    "experience_band",
    *(f"{kind}_name" for kind in POSTING_LABEL_KINDS),
)


def posting_star_view(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Inner-join postings to all nine dimensions and return their attributes, measures and pay."""
    return star_join(open_warehouse(spark, warehouse), _VIEW_ATTRIBUTES).select(
        "source_job_id",
        *_VIEW_ATTRIBUTES,
        "min_salary",
        "max_salary",
        "job_count",
        pay(),
    )


def posting_link_rows(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return one row per skill and per benefit of each posting, with the posting's pay.

    The bridge tables are unioned, so three skills and two benefits produce five rows, not six.
    """
    wh = open_warehouse(spark, warehouse)
    links = union_all(
        named_links(wh, kind)
        .withColumnsRenamed({f"{kind}_id": "label_id", f"{kind}_name": "label_name"})
        .withColumn("link_kind", F.lit(kind))
        for kind in LINK_KINDS
    )
    postings = wh.fact.select("fact_job_id", "source_job_id", pay())
    return join_by_posting(postings, links).select(
        "link_kind", "source_job_id", "label_id", "label_name", "pay"
    )


def posting_profile(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return every posting with sorted arrays of its skill and benefit names."""
    wh = open_warehouse(spark, warehouse)
    postings = with_name_list(wh, with_name_list(wh, wh.fact, "skill"), "benefit")
    return postings.select("source_job_id", "skills", "benefits")
