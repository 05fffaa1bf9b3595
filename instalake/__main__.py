from instalake.cli import main

main()
