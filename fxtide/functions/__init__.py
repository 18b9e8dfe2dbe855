"""Column expressions shared by the operators: JSON decoding, map handling,
time rendering and the text formats of the downstream stores."""
