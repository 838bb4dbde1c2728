"""Text corpus preprocessing for language model training, with one subpackage per operator."""
