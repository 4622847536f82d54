"""Run identity: one id and one timestamp shared by everything a run writes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class Run:
    """A run's id and audit time, fixed once on the Spark driver so that
    every row of every output carries the same values."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @staticmethod
    def fixed(run_id: str, run_ts: datetime) -> "Run":
        return Run(run_id=run_id, run_ts=run_ts)


# Identity used when a report is recomputed for comparison rather than
# published: equal inputs then give identical rows, audit columns included.
REPLAY_RUN_ID = "00000000-0000-4000-8000-000000000000"
REPLAY_RUN_TS = datetime(2025, 7, 2, 6, 0, 0, tzinfo=timezone.utc)


def replay_run() -> Run:
    return Run.fixed(REPLAY_RUN_ID, REPLAY_RUN_TS)
