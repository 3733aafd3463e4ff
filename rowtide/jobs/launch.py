"""Start and run a job, or read its output."""

from collections.abc import Callable, Mapping
from pkgutil import resolve_name
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.errors import ConfigurationError
from rowtide.jobs.definitions import JOBS
from rowtide.jobs.options import JobOptions
from rowtide.jobs.wiring import Job, TwoSteps, Wiring
from rowtide.streaming.flow import ZERO_TRIGGER_INTERVAL


class RunningJob:
    """Handle to a started job. ``queries`` lists its streaming queries, upstream first."""

    def __init__(self, job: Job, wiring: Wiring):
        self._job = job
        self._wiring = wiring
        self._waiting_step = None
        self.queries: list[StreamingQuery] = []
        if job.flow is None:
            return
        steps = job.flow()
        trigger = wiring.trigger_interval
        if not isinstance(steps, TwoSteps):
            self.queries.append(steps.start(wiring.progress, trigger))
            return
        if trigger:
            self.queries.append(steps.flow.start(wiring.progress, trigger))
        else:
            self._waiting_step = steps
        self.queries.insert(0, steps.intake.start(wiring.state / "intake", trigger))

    def wait(self) -> Self:
        """Block until the job terminates, raising its exception if it fails.

        For a two-step job with the ``available_now`` trigger, this also runs the second step once
        the first has finished.
        """
        try:
            while self.queries and not any(
                query.awaitTermination(1) for query in self.queries
            ):
                continue
            if steps := self._waiting_step:
                is_complete = self._wiring.options.flag("input_is_complete")
                flow = steps.flow.only_on_input() if is_complete else steps.flow
                self.queries.append(
                    flow.start(self._wiring.progress, ZERO_TRIGGER_INTERVAL)
                )
                steps.spool.release(self.queries[-1], close_clock=is_complete)
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        self._waiting_step = None
        for query in self.queries:
            query.stop()

    def output(self) -> DataFrame:
        """Return the current contents of the job's output table."""
        return self._job.output()


def start_job(
    spark: SparkSession, name: str, options: str | Mapping[str, Any]
) -> RunningJob:
    """Validate a job's options and start it, resuming from any checkpoint in its ``state_dir``.

    ``name`` is a key of ``JOBS``, or the dotted path of a custom function that takes a ``Wiring``
    and returns a ``Job``.
    """
    return RunningJob(*_build_job(spark, name, options))


def job_output(
    spark: SparkSession, name: str, options: str | Mapping[str, Any]
) -> DataFrame:
    """Read the output written so far by a job with these options, which may be running elsewhere."""
    return _build_job(spark, name, options)[0].output()


def _build_job(
    spark: SparkSession, name: str, options: str | Mapping[str, Any]
) -> tuple[Job, Wiring]:
    wiring = Wiring(spark, JobOptions(options, of_its_own=name not in JOBS))
    return _resolve_job_definition(name)(wiring), wiring


def _resolve_job_definition(name: str) -> Callable[[Wiring], Job]:
    if name in JOBS:
        return JOBS[name]
    if "." not in name:
        raise ConfigurationError(f"unknown job {name!r} (jobs: {', '.join(JOBS)})")
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigurationError(f"cannot load the job {name!r}: {error}") from error
