"""Structured Streaming jobs: change log, detail upserts, search activity, request quotas."""
