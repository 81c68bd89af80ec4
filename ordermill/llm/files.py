"""Binary files in shared storage, written and read inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> str:
    """Write ``folder/name`` whole or not at all: a repeated or lost task never leaves a partial file there."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    system.move(draft, f"{root}/{name}")
    return f"{folder}/{name}"


def read_range(folder: str, name: str, start: int, size: int) -> bytes:
    """``size`` bytes from ``start`` on, fewer at the end of the file."""
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/{name}") as file:
        return file.read_at(min(size, max(0, file.size() - start)), start)
