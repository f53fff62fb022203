"""Names from made-up CVE records, found in made-up texts, against a direct search."""
import json
import re
from collections import Counter

from quarry.operators.entities import mentions, record_names


def words(text):
    return [w.lower() for w in re.findall(r"(?:[^\W\d_]|[0-9])+", text or "")]


def test_every_place_of_a_name_counts(spark):
    affected = [{"vendor": "Acme, Inc.", "product": "Röhre 2"}, {"vendor": "ACME inc", "product": "go go"}, {"vendor": 7, "product": None},
                {"vendor": "--"}, {"product": "Acme"}, "odd", {"vendor": "go go"}]
    bodies = [(200, json.dumps({"containers": {"cna": {"affected": affected}}})), (404, json.dumps({"containers": {"cna": {"affected": [{"vendor": "gone"}]}}})),
              (200, '{"containers": '), (200, None), (200, '{"containers": {"cna": {}}}')]
    names = record_names(spark.createDataFrame(bodies, "http_status int, body string"))
    expected = {("vendor", "acme inc"), ("product", "röhre 2"), ("product", "go go"), ("vendor", "go go"), ("product", "acme")}
    assert {(r.kind, r.name) for r in names.collect()} == expected
    texts = [(1, "ACME-Inc. sells the Röhre 2; acme\ninc!"), (1, "go, go go gone"), (1, "go, go go gone"), (2, "acmes incs röhre 22"), (2, None), (3, ""), (4, "Acme"), (4, "Inc")]
    wanted = Counter()
    for page, text in texts:
        own = words(text)
        for kind, name in expected:
            size = len(name.split())
            wanted[page, kind, name] += sum(own[i : i + size] == name.split() for i in range(len(own)))
    found = mentions(spark.createDataFrame(texts, "page_id long, text string"), names).collect()
    assert {(r.page_id, r.kind, r.name): r.n_mentions for r in found} == {key: n for key, n in wanted.items() if n}
    assert mentions(spark.createDataFrame(texts, "page_id long, text string"), names.where("false")).count() == 0
