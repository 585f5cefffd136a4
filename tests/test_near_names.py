"""Names with typing errors against a comparison of all pairs, on made-up people."""

import datetime as dt
import random

from railspark.operators import near_names
from railspark.schema import TABLES


def near(a, b):
    """Whether one inserted, deleted or replaced character at most makes ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(people):
    """``import: (outcome, person, records)`` for ``(is_import, id, name, birth)``."""
    usable = [p for p in people if p[2] and p[2].strip() and p[3]]
    key, group = {p: " ".join(p[2].lower().split()) for p in usable}, {p: p for p in usable}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, p in enumerate(usable):
        for q in usable[:i]:
            if p[3] == q[3] and near(key[p], key[q]):
                a, b = sorted((find(p), find(q)))
                group[b] = a
    out = {p[1]: ("rejected", None, None) for p in people if p[0]}
    for p in usable:
        own = [q for q in usable if find(q) == find(p)]
        if p[0]:
            first = min(own)
            out[p[1]] = ("new" if first[0] else "known", first[1], len(own))
    return out


def test_people_with_typing_errors(spark, tmp_path):
    draw, births = random.Random(4), [dt.date(1990, 1, 1), dt.date(1990, 1, 2), None]
    names = ["Anna Ivanova", "ann ivanova", "Иван Петров", "иван петро", "aab", "aabb", "a", "b", "", "  ", None, "ab", "𝔘nna"]
    people = set()
    for i in range(160):
        name = draw.choice(names) if i % 3 != 1 or i % 2 else f"Only in imports {i // 30 * 1111}"
        if name and draw.random() < 0.6:
            at = draw.randrange(len(name))
            name = name[:at] + draw.choice(("", "x", "x" + name[at])) + name[at + 1 :]
        people.add((i % 3 > 0, i, name, draw.choice(births[: 2 + (i % 9 == 0)])))
    people = sorted(people, key=lambda p: p[:2])
    rest = ("f", "12", 1)
    stored = spark.createDataFrame([(p[1], p[2], p[3], *rest) for p in people if not p[0]], TABLES["passengers"])
    imports = spark.createDataFrame([(p[1], p[2], p[3], *rest) for p in people if p[0]], "import_id long, full_name string, date_of_birth date, gender string, document_number string, age_category_id int")
    path = str(tmp_path / "passengers")
    stored.write.parquet(path)
    found = {r.import_id: (r.outcome, r.person_id, r.records) for r in near_names.store_people(imports, path, str(tmp_path / "first")).collect()}
    assert found == expected(people)
    new = {v[1] for v in found.values() if v[0] == "new"}
    after = spark.read.parquet(path)
    assert new and after.count() == stored.count() + len(new) == after.select("passenger_id").distinct().count()
    again = near_names.store_people(imports, path, str(tmp_path / "second"))
    assert again.where("outcome = 'new'").isEmpty() and spark.read.parquet(path).count() == after.count()
