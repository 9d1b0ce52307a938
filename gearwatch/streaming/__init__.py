"""Structured Streaming jobs: enrichment, detection and summary stages linked
by topics, the fused single-query pipeline, de-duplication and per-car state.

Every job takes a checkpoint location, so a restart resumes from the saved
offsets and state; the first run reads its source from the earliest message.
Stateless stages append to a topic; stateful ones emit changed rows in update
mode through ``sinks.VersionedFolder``, an idempotent per-batch writer.
"""
