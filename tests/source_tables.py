"""Folders of the source tables that the tests read."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF0001 = f"{DATA_DIR}/sf0.001"
SF001 = f"{DATA_DIR}/sf0.01"
ODD = f"{DATA_DIR}/odd"
