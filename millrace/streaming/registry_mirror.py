"""A typed mirror of a CDC source table, with schema evolution driven by the schema registry."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.frames import local_frame
from millrace.sources.evolving_table import is_schema_change
from millrace.streaming.changes import build_mirror_table
from millrace.streaming.live_table import LiveTable
from millrace.streaming.registry_landing import RegistryLanding
from millrace.streaming.runner import POLL_SECONDS, await_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegistryMirror:
    """Runs two queries: one lands messages, and the other merges those from ``topic`` into the mirror in ``folder``.

    A query's schema is fixed at startup, so the merge query restarts from its checkpoint whenever the topic gets a new
    schema version. Existing rows are not rewritten: they are read with the widened schema, with nulls in new columns.
    """

    landing: RegistryLanding
    topic: str
    folder: str
    key: str = "id"

    def catch_up(self, messages: DataFrame, interval: str | None = None) -> DataFrame:
        """Process all available messages or, if ``interval`` is set, run until either query is stopped.

        Returns the current rows with their ``last_lsn``. Until the topic has a schema, that is the only column.
        """
        landing_query = self.landing.start(messages, interval)
        try:
            while interval and self._merge_until_changed(landing_query, interval):
                continue
            if interval:
                landing_query.stop()
            await_all(landing_query)
        finally:
            landing_query.stop()
        mirror = self._copy()
        return (
            mirror.catch_up()
            if mirror
            else local_frame(messages.sparkSession, [], "last_lsn bigint")
        )

    def _merge_until_changed(
        self, landing_query: StreamingQuery, interval: str
    ) -> bool:
        """Run the merge query until the schema changes or either query stops. Return whether to restart it."""
        mirror = self._copy()
        if not mirror:
            return not landing_query.awaitTermination(POLL_SECONDS)
        merge_query = mirror.start(interval)
        try:
            while landing_query.isActive and not merge_query.awaitTermination(
                POLL_SECONDS
            ):
                continue
        except StreamingQueryException as error:
            if not is_schema_change(error):
                raise
            log.info(
                "%s has a new version; its copy goes on with the new columns",
                self.topic,
            )
            return landing_query.isActive
        finally:
            merge_query.stop()
        return False

    def _copy(self) -> LiveTable | None:
        change_stream = self.landing.stream(self.topic)
        return (
            None
            if change_stream is None
            else build_mirror_table(change_stream, self.folder, self.key)
        )
