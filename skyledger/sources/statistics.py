"""Row counts collected at write time, so that they can be read later without a table scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from skyledger.functions import quoted
from skyledger.sources.store import Store

STATISTICS_TABLE = "table_statistics"


def publish_with_statistics(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Publish the tables together with `table_statistics`, which records the `table_name` and `row_count` of each."""
    observations = {name: Observation() for name in tables}
    with store.new_version() as version:
        for name, df in tables.items():
            version.write(name, df.observe(observations[name], expr("count(*) AS n")))
        version.flush()
        values_sql = ", ".join(
            f"({quoted(name)}, {observation.get['n']}L)"
            for name, observation in observations.items()
        )
        version.write(
            STATISTICS_TABLE,
            store.spark.sql(
                f"VALUES {values_sql} AS counts(table_name, row_count)"
            ).coalesce(1),
        )
