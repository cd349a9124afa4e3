"""Every listed word of the employer keys, with keys written out by hand.

Names are invented.  Cases where the profiles differ, or where an earlier word
takes part of a later one, show that words stand in the right list and place.
"""

from pyspark.sql import functions as F

from laborlens.functions.names import join_key, report_key, wage_key

REMOVED_BY_ALL = """
inc llc limited incorporated corporate corporation company lp ltd university associate associates group holding lab labs
service services online system systems solution solutions data infotech digital web
consulting financial technology technologies communication communications entertainment information business
network networks resource resources international global america americas usa
""".split()

# name: join key, report key, wage key
CASES = {
    "Qy Incorporation": ("qy orporation", "qy orporation", "qy orporation"),
    "Qy LLP": ("qy", "qy", "qy l"),
    "Qy Corp": ("qy", "qy", "qy corp"),
    "Qy Com Zed": ("qyzed", "qyzed", "qyzed"),
    "Qy Co Zed": ("qyzed", "qyzed", "qyzed"),
    "Qy Corp Zed": ("qyzed", "qyzed", "qyzed"),
    "Qy Com, Zed": ("qyzed", "qy zed", "qyzed"),
    "Qy Co, Zed": ("qyzed", "qy zed", "qyzed"),
    "Qy Corp, Zed": ("qyzed", "qy zed", "qyzed"),
    "Qy.Co Zed": ("qyco zed", "qyzed", "qyco zed"),
    "Qy Info Zed": ("qyzed", "qyzed", "qyzed"),
    # " soft" starts one character before "software" and so takes it apart.
    "Qy Software": ("qyware", "qyware", "qy"),
    "Qysoftware": ("qy", "qy", "qy"),
    "Qy Soft": ("qy", "qy", "qy"),
    "Qysoft": ("qysoft", "qysoft", "qy"),
    "Qy Solns": ("qy", "qy", "qy solns"),
    "Qy IT Zed": ("qyzed", "qyzed", "qyzed"),
    "Qy Consultancy": ("qy", "qy", "qy consultancy"),
    "Qy Svcs": ("qy", "qy", "qy svcs"),
    "Qy Tech": ("qy", "qy", "qy tech"),
    "Qy Marketing": ("qy marketing", "qy marketing", "qy"),
    "Qy US Zed": ("qyzed", "qyzed", "qyzed"),
    "Qy US": ("qy", "qy", "qy us"),
    "Qyusa": ("qyusa", "qyusa", "qy"),
    "Qy (Zed) Fed (Ged)": ("qy", "qy", "qy"),
    # Everything between goes, line breaks too.
    "Qy (Zed\nFed)": ("qy", "qy", "qy"),
}


def test_every_word_has_its_key(spark):
    want = {f"Qy {w.title()}": ("qy",) * 3 for w in REMOVED_BY_ALL} | CASES
    names = spark.createDataFrame([(n,) for n in want], "name string")
    c = F.col("name")
    got = {r[0]: tuple(r)[1:] for r in names.select(c, join_key(c), report_key(c), wage_key(c)).collect()}
    assert {n: (got[n], want[n]) for n in want if got[n] != want[n]} == {}
