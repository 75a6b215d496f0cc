"""Pure Python reference implementations that compute expected job outputs row by row."""
