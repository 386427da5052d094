"""Column expressions shared by the operators: level hygiene, time arithmetic and calendar bins."""
