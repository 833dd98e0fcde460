"""Raw export folders: line numbers over split files, and the same rows as from the line tables."""

from __future__ import annotations
from reelstat.sources.csv_files import read_folder_lines


def _write(lines, root):
    texts = {}
    for r in sorted(lines.collect(), key=lambda r: r.line_no):
        texts.setdefault(r.path, []).append(r.line + "\n")
    for path, text in texts.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes("".join(text).encode())
    return str(root)


def test_lines_are_numbered_over_pieces_of_a_file(spark, tmp_path):
    """Made-up lines with carriage returns, blanks and a Unicode line separator."""
    files = {"day=2020-01-01/a+b c%.csv": [f"line {i} \u2028é" * (i % 7) + "\r" * (i % 3) for i in range(900)], "b.csv": ["x"], "c.csv": []}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(x + "\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        read = read_folder_lines(spark, str(tmp_path))
        got = sorted(tuple(r) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((name, i, x) for name, lines in files.items() for i, x in enumerate(lines, 1))
