"""Structured Streaming jobs that incrementally update tables as files arrive.

Revenue can arrive months late and must never be dropped, so no job uses a watermark. Spark's state store holds
only state that stays small without one. State that would grow with every row is stored in tables instead.
"""
