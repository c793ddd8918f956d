import datetime as dt
import gzip
import os
from collections import Counter

import pytest

from filetools import write
from lakelayers.plans import sync

LAYOUT = "k int, v string"
STAMPS = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def test_only_new_and_changed_exports_load(spark, tmp, monkeypatch):
    raw, bronze = f"{tmp}/in/raw", f"{tmp}/bronze"
    run = lambda day: sync.sync_landing(spark, raw, bronze, LAYOUT, STAMPS[day], name_root=f"{tmp}/in")

    def stored():
        rows = sync.read_synced(spark, bronze, LAYOUT).collect()
        return Counter((r.file_name, r.k, r.v, r.etl_processed_at.day) for r in rows)

    write(f"{raw}/a b%.csv", "k,v\n1,x\n1,x\n2,\n")
    write(f"{raw}/b.csv", "k,v\n3,y\n")
    write(f"{raw}/none.csv", "k,v\n")
    assert run(0) == {"raw/a b%.csv": 3, "raw/b.csv": 1, "raw/none.csv": 0}
    first = Counter({("raw/a b%.csv", 1, "x", 1): 2, ("raw/a b%.csv", 2, None, 1): 1, ("raw/b.csv", 3, "y", 1): 1})
    assert stored() == first and run(1) == {}

    # b grows, the others land again as they were, one of them compressed, and a new one comes compressed.
    write(f"{raw}/b.csv", "k,v\n3,y\n4,z\n")
    os.utime(f"{raw}/none.csv", (1e9, 1e9))
    with gzip.open(f"{raw}/a b%.csv.gz", "wt") as f:
        f.write("k,v\n1,x\n2,\n1,x\n")
    with gzip.open(f"{raw}/c.csv.gz", "wt") as f:
        f.write("k,v\n5,w\n")
    assert run(2) == {"raw/b.csv": 2, "raw/c.csv": 1} and run(3) == {}
    grown = first + Counter({("raw/b.csv", 3, "y", 3): 1, ("raw/b.csv", 4, "z", 3): 1, ("raw/c.csv", 5, "w", 3): 1})
    del grown[("raw/b.csv", 3, "y", 1)]
    assert stored() == grown

    # A run that stops before its notes are written is made good by the next one; an export may lose all rows.
    write(f"{raw}/b.csv", "k,v\n")
    write(f"{raw}/d.csv", "k,v\n6,u\n")
    with monkeypatch.context() as m:
        m.setattr(sync.log, "info", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run(4)
    assert run(5) == {"raw/b.csv": 0, "raw/d.csv": 1} and run(6) == {}
    assert stored() == Counter({k: n for k, n in grown.items() if k[0] != "raw/b.csv"}) + Counter({("raw/d.csv", 6, "u", 6): 1})


def test_other_headers_are_refused(spark, tmp):
    write(f"{tmp}/raw/a.csv", "v,k\nx,1\n")
    with pytest.raises(ValueError, match="does not fit"):
        sync.sync_landing(spark, f"{tmp}/raw", f"{tmp}/bronze", LAYOUT)
    assert not os.path.exists(f"{tmp}/bronze")
