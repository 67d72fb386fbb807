"""Parameters for the predefined jobs. Call the operators directly to use other values."""

from wedgework.functions.hashing import hash_pairs
from wedgework.operators.coloring import Coloring
from wedgework.operators.sketch import SketchSpec

NUM_COLORS = 4
NUM_REPETITIONS = 5
PAIRS = hash_pairs(NUM_REPETITIONS)
COLORING = Coloring(NUM_COLORS)
TRIPLE_COLORING = Coloring(3)

SKETCH_SPEC = SketchSpec(depth=5, width=1024, sign_mode="shared")
ITEM_RANGE = (100, 1_000_000_000)
TOP_K = 20

# Number of incremental loads used to merge one day of batches into a stored table.
NUM_LOADS = 2
