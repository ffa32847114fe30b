import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from support import odd, sf001, sf01, spark

__all__ = ["odd", "sf001", "sf01", "spark"]
