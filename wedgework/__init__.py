"""Triangle counting on large graphs and frequency analytics on item streams, for Apache Spark."""

from wedgework.functions.hashing import HashPair, hash_pairs
from wedgework.operators.coloring import Coloring
from wedgework.operators.graph import Graph
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.plans.scratch import ScratchScope
from wedgework.validation import InputChanged, SettingsMismatch

__all__ = [
    "Coloring",
    "CountSketch",
    "Graph",
    "HashPair",
    "InputChanged",
    "ScratchScope",
    "SettingsMismatch",
    "SketchSpec",
    "hash_pairs",
]
