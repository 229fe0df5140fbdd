import os

from footfall.streaming.spool import land_spool


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_spool_lines_land_once_across_restarts(spark, tmp_path):
    spool, out = os.path.join(tmp_path, "spool"), os.path.join(tmp_path, "out")
    os.makedirs(spool)
    # Made-up shop lines for the test, including a malformed one and a repeated one.
    _write(spool, "a.log", ["101565168402,Ann,30,woman,310142,1.50,415077,buy,1000001,a@x.example,2019-08-01",
                            "bad line"])
    _write(spool, "b.log", ["bad line", "111565168403,Bo,41,man,310143,2.00,415066,pv,1000002,b@x.example,2019-08-02"])
    first = land_spool(spark, spool, out, os.path.join(tmp_path, "ck"), 1)
    assert first.count() == 4
    _write(spool, "c.log", ["121565168404,Cy,22,man,310144,3.00,415055,cart,1000003,c@x.example,2019-08-03"])
    again = land_spool(spark, spool, out, os.path.join(tmp_path, "ck"), 1)
    assert again.count() == 5
    assert sorted(r.line for r in again.collect()).count("bad line") == 2
    assert set(os.listdir(spool)) == {"a.log", "b.log", "c.log"}
