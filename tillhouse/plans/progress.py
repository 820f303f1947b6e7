"""Persist job progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from threading import Lock

from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake

log = logging.getLogger(__name__)

# Independent steps, keyed by name, that can run concurrently.
Phase = Mapping[str, Callable[[], object]]
StepListener = Callable[[str], None]


class RunProgress:
    """Track the watermark and completed steps of a job's latest run.

    If the previous run did not complete, its watermark is reused. Its completed steps are
    skipped only when ``run_key`` matches, since a different run has different work to do.
    """

    def __init__(self, lake: Lake, job: str, run_key: str) -> None:
        self._spark = lake.spark
        self._note = lake.progress_note(job)
        self._saving = Lock()
        previous_state = self._note.read_json() or {"complete": True}
        self._state = {"run": run_key, "finished": [], "complete": False}
        if not previous_state["complete"]:
            if "watermark" in previous_state:
                self._state["watermark"] = previous_state["watermark"]
            if previous_state["run"] == run_key:
                self._state["finished"] = previous_state["finished"]

    def watermark(self, compute_watermark: Callable[[], date | None]) -> date | None:
        """Return the run's watermark, computing and saving it only if none is stored yet."""
        if "watermark" not in self._state:
            watermark_date = compute_watermark()
            self._save(watermark=watermark_date and watermark_date.isoformat())
        stored_watermark = self._state["watermark"]
        return stored_watermark and date.fromisoformat(stored_watermark)

    def run(
        self, phases: Iterable[Phase], before_step: StepListener | None = None
    ) -> None:
        """Run pending steps phase by phase. An error in a step or the listener aborts the run."""
        if self._state["finished"]:
            log.info("Resuming after %s", ", ".join(self._state["finished"]))
        for phase in phases:
            pending_steps = [
                name for name in phase if name not in self._state["finished"]
            ]
            if before_step:
                for name in pending_steps:
                    before_step(name)
            run_concurrently(
                self._spark,
                (partial(self._do, name, phase[name]) for name in pending_steps),
            )
        self._save(complete=True)

    def _do(self, name: str, step: Callable[[], object]) -> None:
        log.info("Running %s", name)
        step()
        with self._saving:
            self._save(finished=[*self._state["finished"], name])

    def _save(self, **updates: object) -> None:
        self._state.update(updates)
        self._note.write_json(self._state)
