"""Series followed through renamed codes and names, compared with a plain walk from release to release."""

import datetime as dt
import random
from collections import defaultdict

from pricegrid.operators.chains import continued
from pricegrid.sources.tables import INDEX_OBS_SCHEMA


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def plain(rows):
    feeds = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    low = lambda v: (v is not None, v or 0)
    for office, panel, release, code, name, at, index, pct, received in rows:
        if code is not None:
            series = feeds[office, panel][release][code.removesuffix(".0"), name]
            series[at] = max(series.get(at, (received, None, None)), (received, index, pct), key=lambda r: (r[0], low(r[1]), low(r[2])))
    done = []
    for feed, releases in feeds.items():
        chains, before = {}, {}
        for release, now in sorted(releases.items()):
            gone, new = [s for s in before if s not in now], [s for s in now if s not in before]
            agree = lambda a, b: sum(
                m in now[b] and None not in (v[1], now[b][m][1]) and abs(v[1] - now[b][m][1]) <= 0.001 for m, v in before[a].items()
            )
            n = {(a, b): agree(a, b) for a in gone for b in new}
            came = {b: a for a, b in n if n[a, b] >= 6 and all(n[a, b] > v for k, v in n.items() if k != (a, b) and (k[0] == a or k[1] == b))}
            following = {}
            for s, values in now.items():
                chain = chains.get(s if s in before else came.get(s)) or {"first": release, "names": set(), "months": {}}
                chain["months"] |= {m: v[1:] for m, v in values.items()}
                chain["names"].add(s)
                chain["last"] = (release, s)
                following[s] = chain
            for c in following.values():
                if not any(c is d for _, d in done):
                    done.append((feed, c))
            chains, before = following, now
    return sorted(
        str((*feed, *c["last"][1], c["first"], c["last"][0], len(c["names"]), m, *v)) for feed, c in done for m, v in c["months"].items()
    )


def made_up_feeds():
    """Invented offices whose series are renamed, dropped, split in two equal ones and sent again."""
    random.seed(5)
    rows = []
    for office in ("x", "y", "z"):
        index = {s: [round(random.uniform(90, 130), 3) for _ in range(30)] for s in range(12)}
        index[11] = index[10]
        names = {s: (f"{s:02}", f"name {s}") for s in index}
        for release in range(12, 26):
            for s in random.sample(sorted(index), 3):
                names[s] = (f"{random.randrange(40):02}.0", f"renamed {release} {s}")
            for s in index:
                if random.random() < 0.05 or (office == "y" and release == 20):
                    continue
                for m in range(release - random.choice([4, 12]), release + 1):
                    value = None if random.random() < 0.05 else index[s][m] + random.choice([0, 0, 0, 0.0005, 0.5 if m > release - 3 else 0])
                    rows.append((office, "groups", month(release), *names[s], month(m), value, 0.5, dt.datetime(2024, 1, release)))
                    if random.random() < 0.02:
                        rows += [rows[-1], (*rows[-1][:6], 7.0, None, dt.datetime(2024, 2, 1))]
        rows.append((office, "groups", month(12), None, "no code", month(3), 1.0, 1.0, dt.datetime(2024, 1, 1)))
    random.shuffle(rows)
    return rows


def test_chains_equal_a_plain_walk(spark):
    rows = made_up_feeds()
    found = continued(spark.createDataFrame(rows, INDEX_OBS_SCHEMA)).collect()
    assert sorted(str(tuple(r)) for r in found) == plain(rows)
    assert max(r.n_names for r in found) > 2


def test_no_rows(spark):
    assert continued(spark.createDataFrame([], INDEX_OBS_SCHEMA)).count() == 0
