"""Line parsers that users bring along, with a record of every line they fail on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Gets the chosen columns of a line; returns the record's texts, or nothing for a line that holds no record.
Parser = Callable[..., list[str] | None]


def parse_lines(lines: DataFrame, parser: Parser, inputs: list[str]) -> DataFrame:
    """The rows of ``lines`` with ``record`` (a list of texts, or null) and ``error`` (null unless the parser failed).

    ``inputs`` names the columns that the parser gets.  A failing line changes
    nothing for other lines.  A result that is no list of texts is a failure too.
    """
    def outcome(values: tuple) -> tuple[list[str] | None, str | None]:
        try:
            record = parser(*values)
            if record is not None and not all(isinstance(text, str) for text in record):
                raise TypeError("the parser returned something else than texts")
            return (None if record is None else list(record)), None
        except Exception as problem:  # whatever a user's parser raises belongs to its line
            return None, f"{type(problem).__name__}: {problem}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [outcome(values) for values in zip(*(batch.column(name).to_pylist() for name in inputs))]
            records, errors = pa.array([r for r, _ in found], pa.list_(pa.string())), pa.array([e for _, e in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, records, errors], [*batch.schema.names, "record", "error"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in lines.schema)
    return lines.mapInArrow(run, f"{columns}, record array<string>, error string")


def marked_values(line: str, file_path: str) -> list[str] | None:
    """Example parser: the values of ``name=value#name=value...`` before the line's first space.

    Blank lines hold no record.  Fails if a piece between ``#`` marks has no ``=``.
    """
    if not line:
        return None
    values = []
    for piece in line.split(" ", 1)[0].split("#"):
        name, equals, value = piece.partition("=")
        if not equals:
            raise ValueError(f"no '=' in {piece[:100]!r}")
        values.append(value)
    return values
