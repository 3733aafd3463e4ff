"""Console preview of the rows a job appends."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.session import cached
from rowtide.sinks.warehouse import Warehouse

CONSOLE_ROWS = 20


def show_load(
    table: str, rows: DataFrame, load: str, num_rows: int = CONSOLE_ROWS
) -> None:
    print(f"{table}, load {load}")
    rows.show(num_rows, truncate=False)


@dataclass(frozen=True)
class ConsolePreview:
    """Prints the first rows of each load, untruncated, without reading the source twice."""

    target: Warehouse
    rows_shown: int = CONSOLE_ROWS

    def append(self, table: str, rows: DataFrame, load: str) -> None:
        with cached(rows):
            self.target.append(table, rows, load)
            show_load(table, rows, load, self.rows_shown)

    def has(self, table: str) -> bool:
        return self.target.has(table)

    def read(self, table: str) -> DataFrame:
        return self.target.read(table)
