"""Preparing text corpora for language-model training.

Each module holds one operator over any DataFrame of texts (archives, quality
rules, deduplication, mixing, tokenisation, scoring, language identification,
URL rules); :mod:`tidewatch.llm.jobs` applies them to the project's tables.
"""

from tidewatch import ship_code

ship_code()
