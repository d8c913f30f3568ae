"""Text corpus preparation for language model training: extract, identify, deduplicate, score, encode and shard.

Operators expect an integer `doc_id` column and a `text` column. Operators that add columns overwrite input columns
of the same name and preserve the rest. An empty input produces an empty result with the usual schema.
"""
