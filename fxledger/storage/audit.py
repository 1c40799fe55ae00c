"""Audit log with one row per job step, recording its parent, parameters, timings, row counts and error."""

import logging
import secrets
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fxledger.schemas import SCHEMAS
from fxledger.storage.warehouse import Warehouse, create_local_df

LOG_TABLE = "run_log"
LOG_SCHEMA = f"{SCHEMAS['run_log']}, dropped_count BIGINT"

# Set while the log contains only this warehouse's runs, so that a pre-existing log can still be imported.
NEW_LOG_MARKER = "log_is_new"

logger = logging.getLogger("fxledger")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def format_log_params(params: Mapping[str, object]) -> str:
    """Format parameters as ``@name=value; ...`` for the audit log."""
    return "; ".join(f"@{name}={value}" for name, value in params.items())


@dataclass(kw_only=True)
class Step:
    """An audit log record. The running step sets its own row counts and ``info``."""

    log_id: int
    main_id: int
    parent_id: int | None
    ledger_id: int | None = None
    started_at: datetime
    ended_at: datetime | None = None
    duration_ms: int | None = None
    row_count: int | None = None
    step: str
    params: str
    info: str | None = None
    error_text: str | None = None
    dropped_count: int | None = None


class RunLog:
    """Buffers the steps of one run and writes them to the log table when the root step ends, even on failure."""

    def __init__(self, warehouse: Warehouse):
        self.main_id = secrets.randbits(62)
        self._warehouse = warehouse
        self._log_ids = count(self.main_id)
        self._steps: list[Step] = []
        self._running_id: ContextVar[int | None] = ContextVar(
            "running_step", default=None
        )

    @contextmanager
    def step(self, name: str, **params: object) -> Iterator[Step]:
        """Log the block as a child of the enclosing step. Exceptions are recorded and re-raised."""
        step = Step(
            log_id=next(self._log_ids),
            main_id=self.main_id,
            parent_id=self._running_id.get(),
            started_at=utc_now(),
            step=name,
            params=format_log_params(params),
        )
        self._steps.append(step)
        token = self._running_id.set(step.log_id)
        try:
            yield step
        except BaseException as error:
            step.error_text = f"{type(error).__name__}: {error}"
            logger.error("%s failed: %s", name, step.error_text)
            raise
        finally:
            step.ended_at = utc_now()
            step.duration_ms = (step.ended_at - step.started_at) // timedelta(
                milliseconds=1
            )
            metrics = {
                "rows": step.row_count,
                "dropped": step.dropped_count,
                "ms": step.duration_ms,
            }
            summary = ", ".join(
                f"{value} {unit}"
                for unit, value in metrics.items()
                if value is not None
            )
            logger.info(
                "%s: %s%s", name, summary, f" ({step.info})" if step.info else ""
            )
            self._running_id.reset(token)
            if step.parent_id is None:
                self._store()

    def _store(self) -> None:
        steps_df = create_local_df(
            self._warehouse.spark, LOG_SCHEMA, [asdict(step) for step in self._steps]
        )
        with self._warehouse.transaction() as transaction:
            if not transaction.has(LOG_TABLE):
                transaction.marks[NEW_LOG_MARKER] = True
            transaction.append(LOG_TABLE, steps_df)


def read_last_run(warehouse: Warehouse) -> DataFrame:
    """Return the logged steps of the most recently started run, each with its parent step's name."""
    log_df = warehouse.read(LOG_TABLE)
    steps_df = log_df.filter(
        col("main_id") == log_df.selectExpr("max_by(main_id, started_at)").scalar()
    )
    parents_df = steps_df.selectExpr("log_id AS parent_id", "step AS parent_step")
    return steps_df.join(parents_df, "parent_id", "left").select(
        "step",
        "parent_step",
        "row_count",
        "dropped_count",
        "error_text",
        "params",
        "started_at",
        "ended_at",
    )
