"""Structured Streaming jobs that update warehouse tables as files arrive.

Each job takes ``(spark, source, target, pace)`` and returns its table once the query terminates.
When restarted on the same target, it resumes from its checkpoint. No watermarks are used, because
late-arriving sales must always be counted.
"""
