"""Raw files read in one piece and in many splits."""

import pytest

from tessera.sources import ballots, bibliography

VOTES = ",".join(["republican", *"yn?yn?yn?yn?yn? "])


@pytest.fixture(params=["134217728", "7", "64"])
def split_bytes(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(folder, files):
    for name, text in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(text.encode())


def test_dump_records_keep_their_place(spark, out_dir, split_bytes):
    # made-up records with delimiters side by side, half delimiters and long characters
    files = {
        "a.txt": "#*First é\n#indexA\r\n#%B\n#*#*#*日本語 title 🙂#\n#index7\n**#*  \n#*last",
        "b.txt": "head##**tail#*",
        "c.txt": "no delimiter # * at all\n" * 5,
    }
    write(out_dir, files)
    expected = set()
    for name, text in files.items():
        start = 0
        for record in text.split("#*"):
            if record:
                expected.add((name, start, record))
            start += len(record.encode()) + 2
    found = [tuple(r) for r in bibliography.read_dump_files(spark, out_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_vote_lines_keep_their_place_and_bad_lines_are_reported(spark, out_dir, split_bytes):
    # made-up lines, some with too few or too many fields
    lines = {"b.txt": [VOTES] * 9 + ["too,short", VOTES.replace("y", "")], "B.txt": [VOTES, "", VOTES + ",y"], "é.txt": [VOTES]}
    write(out_dir, {name: "\r\n".join(own) + "\n" * (name != "B.txt") for name, own in lines.items()})
    loaded, rejected = ballots.load_vote_files(spark, out_dir)
    every = [(name, i, line) for name in ("B.txt", "b.txt", "é.txt") for i, line in enumerate(lines[name], 1)]
    fits = lambda line: line.count(",") == 16
    assert sorted(tuple(r) for r in loaded.collect()) == [(n, f, i, *line.split(",")) for n, (f, i, line) in enumerate(every, 1) if fits(line)]
    assert sorted(tuple(r) for r in rejected.collect()) == [(n, f, i, line.count(",") + 1, line) for n, (f, i, line) in enumerate(every, 1) if not fits(line)]
