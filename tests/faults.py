"""Fault injection helpers that simulate crashes during table writes and file moves."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from hazeline.sources.files import Location
from hazeline.sources.table import Table
from tests.builders import get_data_file_mtimes, to_local_path


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def _inject_write_failure(is_chosen):
    """Fail a table write with a partial commit: replaced files are deleted, but only some new files are in place."""
    original_write = Table._write

    def failing_write(table, df, overwrite_mode=None):
        if not is_chosen(table, overwrite_mode):
            return original_write(table, df, overwrite_mode)
        files_before = get_data_file_mtimes(table.path)
        original_write(table, df, overwrite_mode)
        for name in sorted(
            get_data_file_mtimes(table.path).keys() - files_before.keys()
        )[::2]:
            (to_local_path(table.path) / name).unlink()
        raise Stopped

    with patch.object(Table, "_write", failing_write):
        yield


@contextmanager
def stop_before_move(number):
    """Fail just before the nth file move, where ``number`` is 1-based."""
    original_move = Location.move_to
    call_counter = count(1)

    def failing_move(source, target):
        if next(call_counter) == number:
            raise Stopped
        original_move(source, target)

    with patch.object(Location, "move_to", failing_move):
        yield


def fail_on_overwrite():
    """Fail during the first write that overwrites existing rows."""
    return _inject_write_failure(lambda _, overwrite_mode: overwrite_mode is not None)


def fail_on_nth_write(number):
    """Fail during the nth table write, where ``number`` is 1-based."""
    call_counter = count(1)
    return _inject_write_failure(lambda *_: next(call_counter) == number)


def fail_on_write_to(dir_name):
    """Fail during the first write to the table whose directory is named ``dir_name``."""
    return _inject_write_failure(
        lambda table, _: to_local_path(table.path).name == dir_name
    )
