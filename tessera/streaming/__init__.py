"""Structured Streaming jobs. Each reads its input as a stream, keeps state
in a checkpoint under the session's checkpoint directory, writes every
micro-batch to a keyed table, and returns the table's final state once the
available input has been consumed."""

from tessera.streaming.changes import voter_changes_stream
from tessera.streaming.jobs import (
    activity_stream_login_counts,
    pageview_stream_domain_totals,
    stream_voter_changes,
    streaming_line_search,
    votes_batch_then_stream,
    votes_by_party_and_hour,
    votes_per_hour,
    votes_stream,
    votes_stream_offsets,
    votes_stream_quarantined,
    votes_stream_restart,
)
from tessera.streaming.sessions import contributor_sessions

__all__ = [
    "activity_stream_login_counts",
    "contributor_sessions",
    "pageview_stream_domain_totals",
    "stream_voter_changes",
    "streaming_line_search",
    "voter_changes_stream",
    "votes_batch_then_stream",
    "votes_by_party_and_hour",
    "votes_per_hour",
    "votes_stream",
    "votes_stream_offsets",
    "votes_stream_quarantined",
    "votes_stream_restart",
]
