"""What happens to one picture inside a task: decoding, resizing and warping."""
