"""Two chained tasks: aggregate new rides into monthly facts, then log fact table statistics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from spokehouse.functions.dates import timestamp_literal
from spokehouse.reports.ride_facts import FACTS_SCHEMA, monthly_facts
from spokehouse.schemas import BIGINT, INT, STRING, TIMESTAMP, struct
from spokehouse.sources.batches import BatchTable, Journal
from spokehouse.sources.tracked import utc_now
from spokehouse.streaming.change_stream import ChangeStream

ROLLUP_TASK = "T_RIDES_AGG"
LOG_TASK = "T_RIDES_LOG"
SUCCEEDED = "SUCCEEDED"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

LOAD_LOG_SCHEMA = struct(
    max_loaded_month=TIMESTAMP,
    fact_rows=BIGINT,
    fact_rides=BIGINT,
    inserted_date=TIMESTAMP,
)
TASK_HISTORY_SCHEMA = struct(
    task_name=STRING,
    run_no=INT,
    state=STRING,
    rows_consumed=BIGINT,
    rows_written=BIGINT,
    scheduled_time=TIMESTAMP,
)


class RollupTasks:
    """Maintains ``facts``, ``load_log`` and a run history in ``folder`` from a change stream.

    Call ``run`` from any scheduler. The fact table is append-only: a late-arriving ride adds
    another row for its month. ``rollup`` transforms the pending changes into fact rows.
    """

    def __init__(
        self,
        stream: ChangeStream,
        folder: str,
        rollup: Callable[[DataFrame], DataFrame] = monthly_facts,
        clock: Callable[[], datetime] = utc_now,
    ):
        spark = stream.log.spark
        self.stream = stream
        self.facts = BatchTable(spark, f"{folder}/fact_rides", FACTS_SCHEMA, "run_no")
        self.load_log = BatchTable(
            spark, f"{folder}/log_fact_rides", LOAD_LOG_SCHEMA, "run_no"
        )
        self._attempts = Journal(spark, f"{folder}/task_history")
        self._rollup, self._clock = rollup, clock

    def run(self) -> str:
        """Run the tasks once. Returns SUCCEEDED, or SKIPPED if no changes were pending.

        Failures are recorded and re-raised. If the rollup fails, its changes stay pending for the
        next run. If the job is interrupted after the rollup, the next call resumes the same run.
        """
        run_no, rollup_done = self._next_step()
        if not rollup_done:
            with self._attempt(ROLLUP_TASK, run_no) as outcome:
                consume_result = self.stream.consume(self.facts, self._rollup, run_no)
                outcome.update(
                    consume_result._asdict() if consume_result else {"state": SKIPPED}
                )
            if not consume_result:
                return SKIPPED
        with self._attempt(LOG_TASK, run_no) as outcome:
            outcome["rows_written"] = self.load_log.append(run_no, self._log_row())[
                "row_count"
            ]
        return SUCCEEDED

    def catch_up(self) -> None:
        """Run once, then again if changes remain, e.g. after resuming an interrupted run."""
        self.run()
        if self.stream.has_data():
            self.run()

    def history(
        self, task_name: str | None = None, newest: int | None = None
    ) -> DataFrame:
        """Return task attempts, newest first, optionally filtered by ``task_name``.

        ``newest`` limits the read to that many recent attempts, regardless of the history's size.
        """
        attempts_df = self._attempts.read(TASK_HISTORY_SCHEMA, newest)
        if task_name is not None:
            attempts_df = attempts_df.filter(col("task_name") == task_name)
        return attempts_df.orderBy(
            desc("scheduled_time"), desc("run_no"), desc("task_name")
        )

    def truncate(self) -> None:
        """Truncate the fact table and load log. Changes already consumed are not reprocessed."""
        self.facts.truncate()
        self.load_log.truncate()

    def _next_step(self) -> tuple[int, bool]:
        """Return the run number to start or resume, and whether its rollup is recorded as done."""
        last_attempt = self._attempts.latest()
        if last_attempt is None:
            return 1, False
        run_no = last_attempt["run_no"]
        task_state = (last_attempt["task_name"], last_attempt["state"])
        if task_state in {(ROLLUP_TASK, SUCCEEDED), (LOG_TASK, FAILED)}:
            return run_no, True
        failed_after_writing = task_state == (ROLLUP_TASK, FAILED) and self.facts.has(
            run_no
        )
        return run_no if failed_after_writing else run_no + 1, False

    def _log_row(self) -> DataFrame:
        return self.facts.read().agg(
            F.max("month").alias("max_loaded_month"),
            count("*").alias("fact_rows"),
            F.sum("number_of_rides").alias("fact_rides"),
            timestamp_literal(self._clock()).alias("inserted_date"),
        )

    @contextmanager
    def _attempt(self, task_name: str, run_no: int) -> Iterator[dict[str, str | int]]:
        """Record a task attempt in the history, including any fields set on the yielded dict."""
        entry = {
            "task_name": task_name,
            "run_no": run_no,
            "rows_consumed": 0,
            "rows_written": 0,
            "scheduled_time": self._clock().isoformat(),
        }
        outcome: dict[str, str | int] = {"state": SUCCEEDED}
        try:
            yield outcome
        except Exception:
            self._attempts.add(**entry, state=FAILED)
            raise
        self._attempts.add(**entry | outcome)
