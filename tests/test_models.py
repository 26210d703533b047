"""Login risk and order timeout models on made-up events."""

import random

from eventlens.plans import models
from eventlens.plans.models import login_risk_model

START = 1_764_000_000


def test_a_missing_address_is_known_from_earlier_attempts_without_one(spark, tmp_path):
    # Made-up logins: user 1 never has an address, user 2 loses it at the end.
    rows = [(i, 1, None, "200", START + i * 3600) for i in range(40)]
    rows += [(100 + i, 2, "10.0.0.2" if i < 39 else None, "200", START + i * 3600) for i in range(40)]
    spark.createDataFrame(rows, "event_id long, user_id long, ip string, login_flag string, ts long").write.parquet(f"{tmp_path}/login_events.parquet")
    scored = {r.event_id: r for r in login_risk_model(spark, str(tmp_path)).collect()}
    assert not scored[39].new_ip and scored[139].new_ip and not scored[138].new_ip
    assert scored[139].risk > scored[39].risk


def test_timeouts_without_a_pattern_are_not_predicted(spark, tmp_path):
    # Made-up orders: each is paid or not by the toss of a coin.
    rng, rows = random.Random(11), []
    for order in range(9000):
        t, user = START + order * 400, f"u{order % 300}"
        rows.append((2 * order, user, "create", t))
        if rng.random() < 0.5:
            rows.append((2 * order + 1, user, "pay", t + 60))
    spark.createDataFrame(rows, "event_id long, user_id string, event_type string, ts long").write.parquet(f"{tmp_path}/order_events.parquet")
    quality = models.order_timeout_model_quality(spark, str(tmp_path)).first()
    assert quality.held_out > 2000 and abs(quality.auc - 0.5) < 0.05

    # Changing the outcomes after the cut leaves the features as they are.
    features, cut = models.order_timeout_features(spark, str(tmp_path))
    later = [row for row in rows if row[2] == "create" or row[3] * 1_000_000 < cut]
    spark.createDataFrame(later, "event_id long, user_id string, event_type string, ts long").write.parquet(f"{tmp_path}/unpaid/order_events.parquet")
    unpaid, _ = models.order_timeout_features(spark, f"{tmp_path}/unpaid")
    columns = ["create_event_id", *models.FEATURES]
    assert features.select(columns).exceptAll(unpaid.select(columns)).count() == 0
