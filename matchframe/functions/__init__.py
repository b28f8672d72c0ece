"""Column expressions shared by the operators (all JVM-side built-ins)."""

from matchframe.functions.columns import *
