"""Labels taken from the folder layout of raw log files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.times import parse_wall_clock


def _parts(path: Column) -> Column:
    return F.split(path, "/")


def access_day(path: Column) -> Column:
    """``yy-MM-dd`` from a path ``.../yy/MM/dd/HH/file``."""
    p = _parts(path)
    return F.concat_ws("-", F.try_element_at(p, F.lit(-5)), F.try_element_at(p, F.lit(-4)),
                       F.try_element_at(p, F.lit(-3)))


def access_hour(path: Column) -> Column:
    """``HH`` from a path ``.../yy/MM/dd/HH/file``."""
    return F.try_element_at(_parts(path), F.lit(-2))


def access_path_hour(path: Column) -> Column:
    """Start of the hour a ``.../yy/MM/dd/HH/file`` folder stands for, as wall clock."""
    p = _parts(path)
    text = F.concat(F.lit("20"), F.try_element_at(p, F.lit(-5)), F.lit("-"),
                    F.try_element_at(p, F.lit(-4)), F.lit("-"), F.try_element_at(p, F.lit(-3)),
                    F.lit(" "), F.try_element_at(p, F.lit(-2)), F.lit(":00:00"))
    return parse_wall_clock(text, "yyyy-MM-dd HH:mm:ss")


def server_file_day(path: Column) -> Column:
    """Parent folder of a server log file: ``.../<file_day>/<name>.<group>.<HH>``."""
    return F.try_element_at(_parts(path), F.lit(-2))


def server_file_hour(path: Column) -> Column:
    """The last two characters of the path (the hour label of the file)."""
    return F.right(path, F.lit(2))


def server_log_name(path: Column) -> Column:
    """File name without its final ``.<digits>.<two digits>``."""
    name = F.try_element_at(_parts(path), F.lit(-1))
    return F.regexp_replace(name, "\\.[0-9]+\\.[0-9]{2}$", "")


def ledger_name(path: Column) -> Column:
    """The folder right after ``biz/`` (purchase, sell or other)."""
    return F.regexp_extract(path, "(?:^|/)biz/([^/]+)/", 1)
