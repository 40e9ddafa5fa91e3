"""Operators that turn a table of documents into training data for language models.

Documents have a bigint ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

from hiremart.llm.chat import Template, format_conversations, read_conversations
from hiremart.llm.collisions import Resemblance
from hiremart.llm.copies import drop_copies, find_copies
from hiremart.llm.decontamination import LeakRule, drop_leaks, find_leaks
from hiremart.llm.language_model import score_language
from hiremart.llm.mixing import Mix, plan_mix
from hiremart.llm.near_copies import drop_near_copies, find_near_copies
from hiremart.llm.repeats import remove_repeats
from hiremart.llm.secrets import find_secrets, fit_secret_tagger
from hiremart.llm.toxicity import Ftrl, drop_toxic, fit_toxicity, score_toxicity
from hiremart.llm.urls import judge_urls

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Ftrl",
    "LeakRule",
    "Mix",
    "Resemblance",
    "Template",
    "drop_copies",
    "drop_leaks",
    "drop_near_copies",
    "drop_toxic",
    "find_copies",
    "find_leaks",
    "find_near_copies",
    "find_secrets",
    "fit_secret_tagger",
    "fit_toxicity",
    "format_conversations",
    "judge_urls",
    "plan_mix",
    "read_conversations",
    "remove_repeats",
    "score_language",
    "score_toxicity",
]
