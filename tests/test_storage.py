"""Stored feature tables, models and assignments: reuse only on a matching manifest."""

import os
import shutil

import numpy as np
import pytest
from playstyle.plans import segmentation as SG


def frame(spark, rows):
    return spark.createDataFrame(rows, "sid string, features array<double>")


def test_segment_players_strict_mode_fails_on_invalid_games(spark, sf001, scratch_dir):
    with pytest.raises(Exception):
        SG.segment_players(spark, sf001, out_dir=f"{scratch_dir}/strict", on_invalid="error").collect()
