"""Shared purchases carry tokens that still add up, and no device id."""

import hashlib
import hmac
import os

import pytest
from keyflow.plans import purchases, sharing


def test_tokens_replace_devices(spark, odd_dir, scratch):
    got = {r.line_id: r for r in sharing.pseudonymize_purchases(spark, odd_dir, f"{scratch}/out", secret="made up").collect()}
    valid = purchases.valid_purchases(spark, odd_dir).collect()
    assert len(got) == len(valid) > 0
    for row in valid:
        token = hmac.new(b"made up", row.device.encode(), hashlib.sha256).hexdigest()
        assert (got[row.line_id].token, got[row.line_id].amount, got[row.line_id].app) == (token, row.amount, row.app)
    assert spark.read.parquet(f"{scratch}/out/quarantine").columns == ["line_id", "path"]
