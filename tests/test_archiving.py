"""A killed archive run is finished by the next one. The files are made up for the test."""

import os
import shutil

from feedyard.operators.archiving import archive_with_journal, begin_moves
from feedyard.session import fresh_dir
from feedyard.spec import FeedSpec

SPEC = FeedSpec(name="checks", fields=(), landing="in/", archive="done/")


def _tree(root):
    return {os.path.relpath(os.path.join(d, n), root): open(os.path.join(d, n), "rb").read() for d, _, names in os.walk(root) for n in names}


def test_a_killed_run_is_finished_and_overwrites_nothing(spark, workdir):
    os.makedirs(f"{workdir}/in/m"), os.makedirs(f"{workdir}/done/checks/m")
    names = ["untouched", "partial", "copied", "moved", "occupied"]
    text = {n: f"content of {n}, long enough to cut".encode() for n in names}
    for n in names:
        with open(f"{workdir}/in/m/{n}.csv", "wb") as f:
            f.write(text[n])
    journal = fresh_dir(spark, "journal")
    files = spark.createDataFrame([(f"in/m/{n}.csv",) for n in names], "object_key string")
    entries = {r["object_key"]: r for r in begin_moves(spark, files.where("object_key rlike 'partial|copied|moved'"), SPEC, workdir, journal).collect()}
    with open(f"{workdir}/{entries['in/m/partial.csv']['copy_key']}", "wb") as f:
        f.write(text["partial"][:10])
    shutil.copyfile(f"{workdir}/in/m/copied.csv", f"{workdir}/done/checks/m/copied.csv")
    shutil.move(f"{workdir}/in/m/moved.csv", f"{workdir}/done/checks/m/moved.csv")
    with open(f"{workdir}/done/checks/m/occupied.csv", "wb") as f:
        f.write(b"somebody else's")

    found = {r["object_key"][5:-4]: r for r in archive_with_journal(spark, files, SPEC, workdir, journal).collect()}
    assert {n: (r["found"], r["in_landing"], r["same_bytes"]) for n, r in found.items()} == {n: (n, n == "occupied", n != "occupied") for n in names}
    after = {f"done/checks/m/{n}.csv": text[n] for n in names if n != "occupied"}
    after |= {"done/checks/m/occupied.csv": b"somebody else's", "in/m/occupied.csv": text["occupied"]}
    assert {k: v for k, v in _tree(workdir).items() if not k.endswith(".crc")} == after
    again = archive_with_journal(spark, files, SPEC, workdir, journal).collect()
    assert all(r["same_bytes"] for r in again if r["found"] == "moved") and len([r for r in again if r["found"] == "moved"]) == 4
    assert {k: v for k, v in _tree(workdir).items() if not k.endswith(".crc")} == after

    with open(f"{workdir}/in/m/moved.csv", "wb") as f:  # another file under an archived name
        f.write(b"sent again, changed")
    last = {r["object_key"]: r["found"] for r in archive_with_journal(spark, files, SPEC, workdir, journal).collect()}
    assert last["in/m/moved.csv"] == "occupied"
