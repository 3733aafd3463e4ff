"""Deployable streaming jobs, started by name with JSON options."""

from rowtide.jobs.definitions import JOBS
from rowtide.jobs.launch import RunningJob, job_output, start_job
from rowtide.jobs.wiring import Job, TwoSteps, Wiring

__all__ = [
    "JOBS",
    "Job",
    "RunningJob",
    "TwoSteps",
    "Wiring",
    "job_output",
    "start_job",
]
