"""Streaming jobs that incrementally update tables as feed files arrive.

Each job reads ``<feed_dir>/posting_feed.parquet`` as a stream, processes any new files, and returns
its table. Rerun it with the same ``output_dir`` to ingest later files or resume after an
interruption. If ``every`` is set to a trigger interval, such as "1 minute", the job instead polls
for files until it is stopped. ``files_per_batch`` limits the number of files per micro-batch.

No watermark is used, since corrections may arrive years late. Results do not depend on row order
or on how rows are split across files.
"""

from hiremart.streaming.monitors import (
    stream_feed_quality,
    stream_hiring_by_country,
    stream_skill_demand,
)
from hiremart.streaming.postings import stream_upsert_postings

__all__ = [
    "stream_feed_quality",
    "stream_hiring_by_country",
    "stream_skill_demand",
    "stream_upsert_postings",
]
