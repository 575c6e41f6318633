from breedlens.cli import main

main()
