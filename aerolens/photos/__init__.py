"""Photo domain logic: joining photos to their creation times and reporting on the result."""
