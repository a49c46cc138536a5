"""Jobs that read an input folder and publish tables, reports and models to an output folder."""
