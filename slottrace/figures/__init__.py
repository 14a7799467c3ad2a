"""SVG figures. Spark generates the markup, so any number of figures can render in parallel."""
