"""Column-expression helpers shared by every operator."""
