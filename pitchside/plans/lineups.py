"""Line-ups: what each player adds to the goal difference, and which players win together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.schemas import MATCH_MINUTES_LENGTH

# Players solved together in a step; larger teams are divided.
BLOCK_PLAYERS = 64
# Teams with more players, or more rows of players in matches, keep all their players in the common solution.
TEAM_PLAYERS = 256
TEAM_ROWS = 100_000
# The solution is taken once what is left of the equations is this small a part of them.
PRECISION = 1e-11
MOST_STEPS = 200

# An equation of match ``id``, or of player ``id`` if it gives an own player's effect: one row without a player, and
# one for each player whose effect is in it with the factor ``share``. ``base`` is the factor of the common base.
EQUATIONS = "own boolean, id long, player_id long, share double, base double, difference double"


def _without_own_players(rows: pa.Table, squad: pa.Table, penalty: float) -> pa.Table:
    """A team's matches as equations of the players who are in several teams, and the effects of its own players.

    Orthogonal elimination: the squares that remain have the same smallest total.
    """
    several, people = squad["several"].to_numpy(), squad["member"].to_numpy()
    people = np.concatenate([people[~several], people[several]])
    own, n = len(people) - several.sum(), len(people)
    order = np.argsort(people)
    player = order[np.searchsorted(people, rows["player_id"].to_numpy(), sorter=order)]
    matches, first, match = np.unique(rows["match_id"].to_numpy(), return_index=True, return_inverse=True)
    squares = np.zeros((len(matches) + own, n + 2))
    squares[match, player] = rows["share"].to_numpy()
    squares[: len(matches), n] = 1
    squares[: len(matches), n + 1] = rows["difference"].to_numpy()[first]
    squares[len(matches) + np.arange(own), np.arange(own)] = np.sqrt(penalty)
    solved = np.linalg.qr(squares, mode="r")

    def table(of_players: bool, ids: np.ndarray, factors: np.ndarray) -> pa.Table:
        at, other = np.nonzero(factors[:, :-2])
        row = np.concatenate([np.arange(len(factors)), at])
        alone = np.arange(len(row)) < len(factors)
        none = np.zeros(len(factors), dtype=int)
        return pa.table(
            {
                "own": np.full(len(row), of_players),
                "id": ids[row],
                "player_id": pa.array(np.concatenate([none, people[own:][other]]), pa.int64(), mask=alone),
                "share": np.concatenate([none, factors[at, other]]),
                "base": factors[row, -2],
                "difference": factors[row, -1],
            }
        )

    # No more equations are left than there are matches, so each takes the id of one.
    left = table(False, matches, solved[own : n + 1, own:])
    return pa.concat_tables([left, table(True, people[:own], np.linalg.solve(solved[:own, :own], solved[:own, own:]))])


def _block_inverses(shares: DataFrame, teams: DataFrame, penalty: float) -> DataFrame:
    """(player_id, other_id, weight): for each block of players, the inverse of their own equations.

    ``shares`` are factors of players in the equations of matches. A player
    belongs to the team played for most. Blocks only speed up the solution,
    whatever they are.
    """
    home = (
        shares.join(teams.select("match_id", F.xxhash64("team_id").alias("team")), "match_id")
        .groupBy("player_id", "team")
        .agg(F.sum(F.col("share") * F.col("share")).alias("share"))
        .groupBy("player_id")
        .agg(F.max_by("team", F.struct("share", "team")).alias("team"))
    )
    parts = home.groupBy("team").agg(F.ceil(F.count("*") / BLOCK_PLAYERS).alias("parts"))
    blocks = home.join(parts, "team").select(
        "player_id", F.xxhash64("team", F.pmod(F.xxhash64("player_id"), "parts")).alias("block")
    )
    members = shares.join(blocks, "player_id")
    pairs = (
        members.join(members.select("match_id", "block", F.col("player_id").alias("other_id"), F.col("share").alias("other")), ["match_id", "block"])
        .groupBy("block", "player_id", "other_id")
        .agg(F.sum(F.col("share") * F.col("other")).alias("weight"))
    )

    def invert(rows: pa.Table) -> pa.Table:
        players, at = np.unique(rows["player_id"].to_numpy(), return_inverse=True)
        own = penalty * np.eye(len(players))
        own[at, np.searchsorted(players, rows["other_id"].to_numpy())] += rows["weight"].to_numpy()
        n = len(players)
        return pa.table({"player_id": np.repeat(players, n), "other_id": np.tile(players, n), "weight": np.linalg.inv(own).ravel()})

    return pairs.groupBy("block").applyInArrow(invert, "player_id long, other_id long, weight double")


def player_goal_effect(
    match_minutes: DataFrame, matches: DataFrame, save: Callable[[DataFrame], DataFrame], penalty: float = 10.0
) -> DataFrame:
    """What each player adds to a match's goal difference, teammates held equal.

    A ridge regression: differences are explained by a common base and by each
    player's effect times the share of the match that the player was on the
    pitch; ``penalty`` times the squared effects keeps rarely seen players near
    0. It has one row per match and one unknown per player.

    Most players are in one team only. Each team's matches are first turned into
    a few equations of the players it shares with other teams, so that only those
    players are solved together. That is done by the conjugate gradient method,
    which needs two aggregations of these equations a step, and takes few steps, as
    players of one team are first solved among themselves. The other players'
    effects follow from the solution. Matches without a team, and those of teams
    too large for one task, keep all their players.
    ``save`` writes a table and reads it back, so that no step repeats earlier ones.
    """
    scored = matches.where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()).select(
        F.col("id").alias("match_id"), "team_id", (F.col("goals_for") - F.col("goals_against")).cast("double").alias("difference")
    )
    minutes = F.coalesce(F.sum("minutes"), F.lit(0)) / MATCH_MINUTES_LENGTH
    shares = save(
        match_minutes.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "match_id")
        .agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), minutes)).alias("share"))
        .join(scored, "match_id")
    )
    squads = save(shares.groupBy("team_id", "player_id").agg(F.count("*").alias("matches")))
    if not squads.head(1):
        return squads.sparkSession.createDataFrame([], "player_id long, matches long, effect double")
    played = squads.groupBy("player_id").agg(F.sum("matches").alias("matches"), (F.count("*") > 1).alias("several"))
    small = (
        squads.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.count("*").alias("players"), F.sum("matches").alias("rows"))
        .where((F.col("players") <= TEAM_PLAYERS) & (F.col("rows") <= TEAM_ROWS))
        .select("team_id")
    )
    members = squads.join(small, "team_id", "left_semi").join(played, "player_id")
    members = members.select(F.col("team_id").alias("team"), F.col("player_id").alias("member"), "several")
    fewer = (
        shares.join(small, "team_id", "left_semi")
        .groupBy("team_id")
        .cogroup(members.groupBy("team"))
        .applyInArrow(lambda rows, squad: _without_own_players(rows, squad, penalty), EQUATIONS)
    )
    whole = shares.join(small, "team_id", "left_anti").select(
        F.lit(False).alias("own"), F.col("match_id").alias("id"), "player_id", "share", F.lit(1.0).alias("base"), "difference"
    )
    alone = whole.withColumn("player_id", F.lit(None).cast("long")).withColumn("share", F.lit(0.0)).distinct()
    equations = save(fewer.unionByName(whole).unionByName(alone))

    shared = equations.where(~F.col("own") & F.col("player_id").isNotNull()).select("id", "player_id", "share", "base", "difference")
    base, difference = F.col("base"), F.col("difference")
    bases, based_difference = (
        equations.where(~F.col("own") & F.col("player_id").isNull()).agg(F.sum(base * base), F.sum(base * difference)).first()
    )

    def total(product: str) -> F.Column:
        return F.coalesce(F.sum(F.expr(product)), F.lit(0.0))

    inverses = save(
        _block_inverses(shared.select(F.col("id").alias("match_id"), "player_id", "share"), scored.select("match_id", "team_id"), penalty)
    )

    def among_blocks(left: DataFrame) -> DataFrame:
        return (
            inverses.join(left.select(F.col("player_id").alias("other_id"), "left"), "other_id")
            .groupBy("player_id")
            .agg(F.sum(F.col("weight") * F.col("left")).alias("near"))
        )

    state = shared.groupBy("player_id").agg(
        F.sum(F.col("share") * base).alias("based"),
        F.lit(0.0).alias("effect"),
        F.sum(F.col("share") * (difference - based_difference / bases * base)).alias("left"),
    )
    state = save(state.join(among_blocks(state), "player_id").withColumnRenamed("near", "way"))
    fit, size, based_way = state.agg(total("left * way"), total("left * left"), total("way * based")).first()
    start = size
    for _ in range(MOST_STEPS):
        if size <= start * PRECISION**2:
            break
        along = shared.join(state.select("player_id", "way"), "player_id").groupBy("id").agg(F.sum(F.col("share") * F.col("way")).alias("value"))
        back = shared.join(along, "id").groupBy("player_id").agg(F.sum(F.col("share") * F.col("value")).alias("value"))
        push = F.col("value") - based_way / bases * F.col("based") + penalty * F.col("way")
        pushed = save(state.join(back, "player_id").withColumn("push", push).drop("value"))
        step = fit / pushed.agg(F.sum(F.col("way") * F.col("push"))).first()[0]
        moved = pushed.select(
            "player_id", "based", (F.col("effect") + step * F.col("way")).alias("effect"), (F.col("left") - step * F.col("push")).alias("left"), "way"
        )
        moved = save(moved.join(among_blocks(moved), "player_id"))
        earlier, (fit, size, based_near) = fit, moved.agg(total("left * near"), total("left * left"), total("near * based")).first()
        state = moved.withColumn("way", F.col("near") + fit / earlier * F.col("way")).drop("near")
        based_way = based_near + fit / earlier * based_way
    else:
        raise ArithmeticError(f"no solution after {MOST_STEPS} steps")
    common = (based_difference - state.agg(total("effect * based")).first()[0]) / bases
    effects = state.select("player_id", "effect")
    part = F.when(F.col("player_id").isNull(), difference - common * base).otherwise(-F.col("share") * F.coalesce("effect", F.lit(0.0)))
    own = equations.where("own").join(effects, "player_id", "left").groupBy(F.col("id").alias("player_id")).agg(F.sum(part).alias("effect"))
    # Who never had a minute in a match is in no equation, and adds nothing.
    return played.join(effects.unionByName(own), "player_id", "left").select("player_id", "matches", F.coalesce("effect", F.lit(0.0)).alias("effect"))


def closed_groups(matches: list[tuple[bool, list[int]]], least_players: int, least_wins: int) -> Iterator[tuple[list[int], int, int]]:
    """(players, wins, matches) of the groups that the first player of all ``matches`` belongs to and is the rarest of.

    Each match is (won, players, the rarest first), where players before the
    group's own rarest only show that a larger group exists. A player's matches
    are the bits of a number, so a group's are the common bits of its players'.
    """
    owner = matches[0][1][0]
    won = sum(1 << i for i, (win, _) in enumerate(matches) if win)
    played: dict[int, int] = {}
    for i, (_, players) in enumerate(matches):
        for player in players[1:]:
            played[player] = played.get(player, 0) | 1 << i
    common = [(player, bits) for player, bits in played.items() if (bits & won).bit_count() >= least_wins]
    found: dict[int, int] = {}
    waiting = [(won, 0)]
    while waiting:
        wins, first = waiting.pop()
        if found.get(wins, len(common) + 1) <= first:
            continue
        found[wins] = first
        for place in range(first, len(common)):
            fewer = wins & common[place][1]
            if fewer.bit_count() >= least_wins:
                waiting.append((fewer, place + 1))
    for wins in found:
        group = [(player, bits) for player, bits in common if bits & wins == wins]
        if wins.bit_count() >= least_wins and len(group) + 1 >= least_players:
            together = (1 << len(matches)) - 1
            for _, bits in group:
                together &= bits
            yield sorted([owner, *(player for player, _ in group)]), wins.bit_count(), together.bit_count()


GROUPS = "players array<long>, wins long, matches long"


def winning_player_groups(match_minutes: DataFrame, matches: DataFrame, least_players: int = 3, least_wins: int = 8) -> DataFrame:
    """Groups of players who won at least ``least_wins`` matches together, each as large as its wins allow.

    A group is looked for among the matches of its rarest player, the one with
    the fewest wins. So a player who is in very many matches, like the guest
    placeholder, never draws them all together: hardly anyone is more frequent.
    Each match is sent once for every player who has enough more frequent
    teammates in it. ``matches`` counts all matches in which the whole group played.
    """
    known = matches.select(F.col("id").alias("match_id"), F.coalesce(F.col("goals_for") > F.col("goals_against"), F.lit(False)).alias("won"))
    played = match_minutes.where(F.col("player_id").isNotNull()).select("match_id", "player_id").distinct().join(known, "match_id")
    wins = played.where("won").groupBy("player_id").agg(F.count("*").alias("wins")).where(F.col("wins") >= least_wins)
    squads = (
        played.join(wins, "player_id")
        .groupBy("match_id", "won")
        .agg(F.array_sort(F.collect_list(F.struct("wins", "player_id"))).alias("squad"))
        .where(F.size("squad") >= least_players)
    )
    owners = F.posexplode(F.slice("squad", F.lit(1), F.size("squad") - (least_players - 1)))
    sent = squads.select("match_id", "won", F.col("squad.player_id").alias("players"), owners.alias("place", "owner")).select(
        F.col("owner.player_id").alias("owner"),
        "match_id",
        "won",
        F.slice("players", F.col("place") + 1, F.size("players")).alias("players"),
        F.slice("players", F.lit(1), F.col("place")).alias("rarer"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True))
        for _, own in groupby(rows, key=lambda row: row[0]):
            own = list(own)
            # Rarer players who took part in all of a group's wins make it part of a larger group.
            rarer = [(won, set(others)) for _, _, won, _, others in own]
            groups = []
            for players, wins, together in closed_groups([(won, squad) for _, _, won, squad, _ in own], least_players, least_wins):
                inside = set(players)
                shared = [others for (won, others), (_, _, _, squad, _) in zip(rarer, own, strict=True) if won and inside <= set(squad)]
                if not set.intersection(*shared):
                    groups.append({"players": players, "wins": wins, "matches": together})
            if groups:
                schema = pa.schema([("players", pa.list_(pa.int64())), ("wins", pa.int64()), ("matches", pa.int64())])
                yield pa.RecordBatch.from_pylist(groups, schema)

    return sent.repartition("owner").sortWithinPartitions("owner", "match_id").mapInArrow(find, GROUPS)
