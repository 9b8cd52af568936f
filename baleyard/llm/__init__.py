"""Prepare training data for language models: filter, deduplicate, decontaminate, mix and shard.

Most operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column, and return a
narrow report. They read no other columns, so extra columns may have any name. Functions that filter or
upsample documents preserve all input columns. ``baleyard.llm.queries`` applies the operators to
stored tables. Nothing else in the library depends on this package.
"""
