"""Run one corpus operator over a folder of tables: `python -m sluicebox.llm JOB --data FOLDER --output TABLE`."""

from sluicebox.llm.command import run_job
from sluicebox.llm.queries import JOBS

if __name__ == "__main__":
    run_job(JOBS, __doc__)
