"""Match postings to each other and to recruiter requests.

``requests`` is a DataFrame or a Parquet path, and defaults to recruit_requests.parquet in the
warehouse directory.
"""

from hiremart.matching.groups import similar_posting_groups
from hiremart.matching.recommend import recommend_markets
from hiremart.matching.similar import similar_postings

__all__ = [
    "recommend_markets",
    "similar_posting_groups",
    "similar_postings",
]
