"""The command line runs a report job from text drops."""

from __future__ import annotations

from reelstats.__main__ import main
from tests.conftest import scratch_dir
from tests.test_golden import MOVIE_LINES, RATING_LINES


def test_title_report_from_text_files(capsys):
    root = scratch_dir()
    with open(f"{root}/ratings.dat", "w", encoding="utf-8") as f:
        f.write("\r\n".join(RATING_LINES) + "\r\n")
    with open(f"{root}/movies.dat", "w", encoding="utf-8") as f:
        f.write("\n".join(MOVIE_LINES) + "\n")
    args = ["title-report", "--ratings", f"{root}/ratings.dat", "--movies", f"{root}/movies.dat", "--out", f"{root}/out"]
    assert main(args) == 0
    lines = capsys.readouterr().out.splitlines()
    assert "comedies\t1\t2 comedies were rated with 3 or more points." in lines
    assert "most_rated\t1\tAlpha (1995)" in lines
    assert "romances\t1\t\"Hôtel\" Huit (2004)" in lines
