"""Plain pandas versions of the sentiment jobs, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

START = dt.date(2020, 12, 30)


class LexiconModel:
    """The lexicon rule as plain Python."""

    def __init__(self, entries: list[tuple[str, str, float]]):
        self.kind = {w: k for w, k, _ in entries}
        self.weight = {w: float(x) for w, _, x in entries}
        self.pattern = re.compile("[a-z]+")

    def score_text(self, text: str | None) -> float | None:
        if text is None:
            return None
        toks = self.pattern.findall(text.lower())
        values = []
        for i, t in enumerate(toks):
            if self.kind.get(t) != "term":
                continue
            p1 = toks[i - 1] if i >= 1 else None
            p2 = toks[i - 2] if i >= 2 else None
            v = self.weight[t]
            if self.kind.get(p1) == "intensifier":
                v *= self.weight[p1]
                if self.kind.get(p2) == "negator":
                    v *= self.weight[p2]
            elif self.kind.get(p1) == "negator":
                v *= self.weight[p1]
            values.append(v)
        if not values:
            return 0.0
        total = 0.0
        for v in values:
            total += v
        return max(-1.0, min(1.0, total / len(values)))

    def __call__(self, texts: pd.Series) -> pd.Series:
        return texts.map(self.score_text).astype("float64")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def resolved_places(tables_dir: str) -> pd.DataFrame:
    survey = load(tables_dir, "survey_2015")[["country"]]
    places = load(tables_dir, "places")
    cand = places[places.place_type == "country"].merge(survey, left_on="name", right_on="country")
    cand = cand.assign(null_rank=cand.match_rank.isna(), rank=cand.match_rank.fillna(0))
    cand = cand.sort_values(["country", "null_rank", "rank", "place_id"])
    return cand.groupby("country", as_index=False).first()[["country", "place_id"]]


def place_map(tables_dir: str) -> pd.DataFrame:
    resolved = resolved_places(tables_dir)
    places = load(tables_dir, "places")
    inner = places.merge(resolved.rename(columns={"place_id": "contained_in"}), on="contained_in")
    return pd.concat([resolved, inner[["place_id", "country"]]], ignore_index=True)


def _day(ts: pd.Series) -> pd.Series:
    return ts.dt.tz_convert("UTC").dt.date if ts.dt.tz is not None else ts.dt.date


def counted(tables_dir: str, visible=None) -> pd.DataFrame:
    posts = load(tables_dir, "posts")
    posts = posts[(posts.lang == "en") & posts.text.notna()]
    if visible is not None:
        posts = posts[visible(posts)]
    posts = posts.merge(place_map(tables_dir), on="place_id")
    posts = posts.sort_values("received_at").drop_duplicates("post_id")
    return posts.assign(day=_day(posts.created_at))


def daily(tables_dir: str, visible=None, n: int = 5) -> pd.DataFrame:
    model = LexiconModel([tuple(r) for r in load(tables_dir, "lexicon")[["word", "kind", "weight"]].itertuples(index=False)])
    all_counted = counted(tables_dir)
    chosen = counted(tables_dir, visible).sort_values(["created_at", "post_id"], ascending=False)
    chosen = chosen.groupby(["country", "day"]).head(n).copy()
    chosen["polarity"] = model(chosen.text)
    agg = chosen.groupby(["country", "day"]).polarity.agg(["sum", "count", "mean"]).reset_index()
    last = all_counted.day.max()
    days = [START + dt.timedelta(days=i) for i in range((last - START).days + 1)]
    grid = pd.DataFrame([(c, d) for c in resolved_places(tables_dir).country for d in days],
                        columns=["country", "day"])
    out = grid.merge(agg, on=["country", "day"], how="left")
    return pd.DataFrame({
        "country": out.country, "day": out.day,
        "average": (out["sum"] / n).fillna(0.0),
        "n_posts": out["count"].fillna(0).astype("int64"),
        "mean_polarity": out["mean"],
    })
