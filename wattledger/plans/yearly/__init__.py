"""The yearly tables: the country dimension, two fact tables, increases and a comparison."""
